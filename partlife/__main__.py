"""Entry point for `python -m partlife`, also usable as the `spark-submit` application file."""

from partlife.cli import main

if __name__ == "__main__":
    main()

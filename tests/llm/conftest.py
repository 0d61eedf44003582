import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_TEXTS, create_documents_df


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of byte_bpe_50k.json and word_bpe_49k.json"
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    """Return `EDGE_CASE_TEXTS` as documents keyed by index, with the last row duplicated.

    Includes extra columns whose names collide with internal column names.
    """
    df = create_documents_df(spark, EDGE_CASE_TEXTS)
    df = df.unionByName(df.filter(F.col("doc_id") == len(EDGE_CASE_TEXTS) - 1))
    return df.withColumns({name: F.lit("clash") for name in CLASHING_NAMES})


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return create_documents_df(spark, [])

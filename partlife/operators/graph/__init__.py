"""Graph algorithms as iterative joins. None limits depth or collects the graph on one machine.

Edges are (`node`, `parent`) rows. Each iteration is materialized to shared storage, which
truncates the query plan and lets a job survive executor loss.
"""

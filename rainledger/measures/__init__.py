"""Business measures over the star schema, with arbitrary grouping and filters."""

from rainledger.measures.dashboard import MEASURE_NAMES, evaluate, fact_columns

__all__ = ["MEASURE_NAMES", "evaluate", "fact_columns"]

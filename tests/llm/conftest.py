from tests.conftest import data_root, scratch, small_tables, spark, tables

__all__ = ["data_root", "scratch", "small_tables", "spark", "tables"]

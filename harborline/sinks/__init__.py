"""Writers: lake datasets (Parquet, CSV) and SQL tables over JDBC."""

__all__ = []

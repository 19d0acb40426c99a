"""Input readers for Parquet tables, workbooks and tab-separated tariff files."""

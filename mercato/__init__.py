"""Commerce and advertising analytics for an online shop, built on PySpark.

The package turns landed shop order pages, order-management documents, sales
export files, ad insights, competitor listings, chat payloads and stored model
replies into product rankings, customer value tables, daily ad reports,
fulfilment backlogs and message logs.

Layout:
    sources    typed readers of the landed tables
    functions  Column builders (parsing, money, dates, tiers, labels)
    operators  DataFrame -> DataFrame building blocks
    sinks      parquet tables with overwrite, upsert and replace-by-date
    plans      complete jobs taking (spark, data_dir)
    streaming  Structured Streaming forms of the daily jobs
"""

__all__ = ["sources", "functions", "operators", "sinks", "plans", "streaming"]

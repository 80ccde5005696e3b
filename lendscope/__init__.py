"""lendscope: a Spark-native lending data pipeline.

Raw applicant, application, credit-history, loan and economic tables are landed
with lineage (bronze), cleaned and flagged with reusable DataFrame operators
(silver), and turned into a risk feature table, a star schema and portfolio
reports (gold).  Every step is a lazy DataFrame transformation built from
``pyspark.sql.functions`` so Catalyst can prune, push down and pipeline it.
"""

__version__ = "0.1.0"

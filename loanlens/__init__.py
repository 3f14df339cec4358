"""loanlens: consumer-lending analytics on Spark.

Lands raw CSV credit feeds as bronze Parquet with lineage, cleans them into
silver by declarative rules, computes credit-risk marts (gold), publishes
them as SQL tables, and adds scorecard, data-quality, streaming and model
jobs over the same feeds. Every job is a DataFrame function on built-in
Spark; I/O sits at the edges and takes paths as arguments.
"""

__version__ = "0.1.0"

"""ledgerstar: a sales data warehouse built on Spark DataFrames.

Raw CSV deliveries and REST responses are validated, staged, loaded into a
normalized operational model and a star schema (type 1 and type 2 dimensions,
repeatable fact loads, high-water marks) and queried for sales figures. Every
step is a DataFrame transform, so Catalyst plans it and Spark runs it at scale.
"""

__version__ = "0.1.0"

"""Load, maintain and analyse a data lake of daily snapshots of ranked news stories on Spark."""

__version__ = "0.1.0"

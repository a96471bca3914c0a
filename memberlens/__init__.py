"""memberlens: member analytics and audience selection for a shop chain, on PySpark.

Jobs live in ``memberlens.plans`` (batch) and ``memberlens.streaming`` (streams); the
DataFrame operators they compose live in ``memberlens.operators``.
"""

__version__ = "0.1.0"

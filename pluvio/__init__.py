"""pluvio: daily weather observation analytics on Spark.

Operators are functions from DataFrames to DataFrames (``pluvio.operators``),
column expressions live in ``pluvio.functions``, readers and writers in
``pluvio.sources``, end-to-end plans over a data folder in ``pluvio.plans``,
incremental jobs in ``pluvio.streaming`` and the evapotranspiration models in
``pluvio.models``. ``python -m pluvio list`` shows every plan; ``python -m
pluvio <plan> <data folder>`` runs one.
"""

__version__ = "0.1.0"

"""Cistern: Spark ETL from raw open-data feeds to validated data marts and report tables.

``functions`` contains column expressions, ``operators`` contains DataFrame transforms, and
``sources`` contains readers and writers. All three are dataset-agnostic. ``plans`` and
``streaming`` compose them into the wells, vehicles and indicators jobs, and ``queries`` runs each
job against a directory of input tables. ``llm`` prepares text corpora for training; no other
subpackage depends on it.
"""

__version__ = "0.2.0"

"""mestolo: recipe analytics on Spark.

Harvest recipe pages, clean the raw recipe topic, enumerate ingredients,
report on the cleaned recipes and embed preparation steps, as DataFrame and
Structured Streaming jobs.

Sub-packages:

* ``sources``   -- reading and writing tables, topics, catalogue files and the index
* ``functions`` -- column-level helpers (quantity split, text tidying, HTML parts)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- complete jobs that read a folder of tables and return a result
* ``streaming`` -- the continuous forms of the cleaning, listing and scoring jobs
"""

__version__ = "0.1.0"

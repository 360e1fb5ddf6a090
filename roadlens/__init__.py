"""roadlens: traffic and weather event analytics on Apache Spark.

The package turns a feed of US traffic and weather events into reports, a
space-time pairing of traffic with nearby weather, a traffic-type classifier
and a set of Structured Streaming jobs that keep running statistics over the
event topics.

Layout:

* ``roadlens.schema``      the typed event schema shared by batch and stream
* ``roadlens.functions``   column expressions (delay text, codes, distance, CSV)
* ``roadlens.sources``     readers and writers (tables, raw lines, topics)
* ``roadlens.operators``   DataFrame -> DataFrame building blocks
* ``roadlens.ml``          training set, forest training and scoring
* ``roadlens.streaming``   checkpointed stream jobs
* ``roadlens.plans``       runnable jobs over a folder of tables
"""

__all__ = ["schema", "functions", "sources", "operators", "ml", "streaming", "plans"]

"""textcurrent: a PySpark engine that classifies streams of short texts and lands them in tables.

Labelled posts arrive as CSV exports, travel through message topics (raw, tagged with a
prefix, scored with an emotion class) and are landed as Parquet. Every job here is a
DataFrame or Structured Streaming plan; Python runs only as small per-batch helpers.

Subpackages:
    sources    -- tables, CSV export lines and message topics (batch and stream readers)
    sinks      -- Parquet, CSV, topic and quarantine writers
    functions  -- Column -> Column building blocks (tokens, dates, payload decoding)
    operators  -- DataFrame -> DataFrame building blocks (linear model, scans, sketches)
    plans      -- the batch reports and jobs, each a function of (spark, data_dir)
    streaming  -- the streaming jobs, each run to completion over a topic directory
"""

__version__ = "0.1.0"

"""Structured Streaming jobs. Each monitors an input directory and writes its tables under `output`.

There is no event-time watermark to drop late data, so results do not depend on arrival order, micro-batch
boundaries or restarts. Each job returns its running query; see `Pace` for when it terminates.
"""

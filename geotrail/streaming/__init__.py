"""Structured Streaming jobs that keep answers current as data arrives.

Every stream writes through :func:`geotrail.streaming.log.write_batch_log`:
each micro-batch's changed rows go to their own ``batch_id=<n>`` folder,
overwritten if the batch is replayed after a failure, so a restart from the
checkpoint neither loses nor duplicates rows. The current answer is the
latest row per key across batches (:func:`geotrail.streaming.log.latest`).
"""

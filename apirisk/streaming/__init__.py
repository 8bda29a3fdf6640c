"""Structured Streaming forms of normalisation, rates, alerts, sessions and merges.

Streams read a landing folder of gateway (or verdict) files with a declared
schema. Event time is the request time cut to the second, with a 7-hour
watermark. A finite input ends with the end-of-input marker (a record on a
skipped path whose event time lies far ahead) in two consecutive
micro-batches: the first moves the watermark past every open window, the
second runs under it and emits them. The marker itself is never logged.
"""

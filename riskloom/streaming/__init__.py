"""Structured Streaming jobs that update features and monitoring metrics as events arrive.

Events and labels can arrive arbitrarily late, so no job sets a watermark: a late row updates
the stored result instead of being dropped.
"""

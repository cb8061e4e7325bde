"""pressroom: Spark jobs for monitoring news and social posts.

Operators take and return DataFrames (``pressroom.operators``); table readers
and writers live in ``pressroom.sources``; column-expression helpers in
``pressroom.functions``; ready-made jobs over a folder of tables in
``pressroom.plans``; stream jobs in ``pressroom.streaming``.
"""

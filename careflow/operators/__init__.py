"""DataFrame-to-DataFrame analyses over the flows schema.

Each operator takes already filtered flows (``origin``, ``destination``,
``specialty``, ``year``, ``month``, ``age``, ``sex`` ...) and returns a
result DataFrame. Aggregations group by small keys and let Spark combine
partial counts before the shuffle, which also absorbs the very large home
municipalities.
"""

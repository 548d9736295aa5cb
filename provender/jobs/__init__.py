"""One entry point per analysis: ``job(spark, root)`` reads the raw tables below
``root`` and returns the result DataFrame (lazily; nothing is collected)."""

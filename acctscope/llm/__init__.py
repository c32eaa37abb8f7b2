"""Jobs that prepare text for language-model training.

Each module holds one operator as DataFrame functions and one query function
``(spark, root) -> DataFrame`` that applies it to a whole stored table.
"""

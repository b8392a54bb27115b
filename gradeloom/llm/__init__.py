"""Operators that turn a web-scale corpus into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

* A *word* is a run of characters other than space and the control characters 0x09 to 0x0D.
* Every input row is treated as a separate document, even if its id is null or duplicated.
* ``carry`` lists the input columns to pass through to the result, all of them by default. An input
  column with the same name as a result column is overwritten; no other names can collide.
* Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
  retrying its running tasks.
"""

"""Queries over the stored tables of an image root.

Every public function here takes ``(spark, root)``, where ``root`` is the
folder holding the Parquet tables, and returns a DataFrame.  Jobs that also
write results take an output folder as well.
"""

"""Jobs and reports over the input tables of one data location.

Every public function here takes ``(spark, root)``, where ``root`` is the
folder holding the input tables, and returns a DataFrame.
"""

"""Named reports and jobs over a folder of the bank's tables.

Each public function takes ``(spark, source)``, where ``source`` is the
folder holding ``customerinfo``, ``bankchurn``, ``exitcustomers``,
``account_updates`` and ``crm_contacts`` as Parquet, and returns a DataFrame.
"""

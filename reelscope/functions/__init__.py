"""Column expressions (``Column -> Column``) built only from Spark built-ins."""

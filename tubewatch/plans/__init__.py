"""Jobs of ``(spark, base)``: each reads the tables under folder ``base``."""

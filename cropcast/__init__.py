"""cropcast: Spark jobs that clean, enrich, report on and forecast wholesale crop prices."""

__version__ = "0.1.0"

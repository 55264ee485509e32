"""Named jobs.  Each takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns one lazy DataFrame."""

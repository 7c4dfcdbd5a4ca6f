"""salesmart: point-of-sale ELT and reporting on Apache Spark.

Raw stand, menu and sale exports are cleaned, loaded idempotently into a star
schema (vendor, product and time dimensions around a sales fact) and reported
on with DataFrame operators.  See the README for the module map.
"""

__version__ = "0.1.0"

"""Load, validate and analyse taxi trips, weather and city data with Apache Spark.

``hailstone.catalog`` lists the built-in jobs; ``python -m hailstone`` runs them.
"""

__version__ = "0.1.0"

"""parcelrank: rank property managers of mid-sized residential buildings with Spark.

Reads raw registry extracts (contacts, registrations, parcels, violations),
conforms their headers and keys, joins them into a building-level table and
rolls that up into managers ranked by a configurable 0-100 priority score.
"""

__version__ = "0.1.0"

"""Map generalization on Spark.

Turns detailed map features into ones that stay legible at smaller scales: imports OpenStreetMap
elements into typed, projected layers, clusters and merges land cover and building footprints,
simplifies them, and displaces point and line symbols that collide with road symbols.
"""

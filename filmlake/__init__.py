"""filmlake: a Spark-native film-catalogue build and analytics library.

It turns raw title, rating, credit, name and alternative-title dumps into a
cleaned, genre-exploded movie catalogue and derived tables, and offers
DataFrame operators for filtering, summary figures, rankings, genre heatmaps,
director-actor collaboration networks, content similarity and a streaming
rating feed.
"""

__version__ = "0.1.0"

"""crease: cricket ball-by-ball analytics on Apache Spark.

Loads delivery, match, player, line-up and team tables, cleans and enriches
them, and computes innings totals, running scores, season batting tables,
powerplay economy, toss outcomes, venue scores, dismissal counts,
leaderboards and least-squares trend lines, in batch and from a live feed.
"""

__version__ = "0.1.0"

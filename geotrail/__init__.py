"""geotrail: GPS trajectory analytics on Spark.

Loads a raw GPS trajectory dataset (user directories, labeled ids, trajectory
files and transport-mode label files) into users, activities and trackpoints
tables, and answers questions about them with DataFrame jobs: activity counts
and rankings, transport-mode usage, recorded hours per year, distance
travelled, altitude gained, recording gaps, visits to a location, grid-cell
statistics, streaming maintenance of those answers, and a transport-mode
classifier.
"""

__version__ = "0.1.0"

"""riskbeam: customer-risk analytics on Spark.

Raw transaction feeds are landed into Bronze, cleaned into Silver, aggregated
per customer into Gold with a weighted risk score, and fed to an MLlib
default classifier and k-means segmentation. Published score logs are
evaluated, compared and merged into a serving table. Every step is a plain
DataFrame transformation so Catalyst plans the whole job.
"""

__version__ = "0.1.0"

"""Video-engagement analytics on Spark.

Ingests viewing events from recorded API pages and landing files, refines them
through bronze, silver and gold layers into a star schema of media, visitors
and plays, and answers dashboard questions over that star.
"""

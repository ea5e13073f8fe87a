"""DataFrame-to-DataFrame transformations that take no paths and write no outputs.

Most are lazy and only build a query plan. Those that sort into range partitions or scan their input
multiple times checkpoint it eagerly when called.
"""

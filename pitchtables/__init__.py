"""pitchtables: football statistics pages turned into clean, typed Spark tables.

Stored HTML pages of leagues and clubs go in; located, cleaned, entity-tagged
DataFrames come out, with reports of the pages that failed.  See README.md.
"""

__version__ = "0.1.0"

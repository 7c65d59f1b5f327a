"""Saved models as numbered versions, one of which is in use.

A version is written to a folder of its own, moved to its number when complete, and never changed. Which
one is in use is told by empty files named ``<step>-<version>``: the last step counts, so the switch
is the creation of one file, which either happens or does not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

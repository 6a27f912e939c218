"""Access reconciliation on Spark.

The library turns entitlement rules (login, impersonation and device rules) into the
access each API service should grant, compares that with a snapshot of the database
role catalog and its grants, and produces the ordered change set (creates, grants,
revokes, drops) that makes the two agree. Around that core it provisions services in
bulk, validates configuration documents, derives rules from account collections,
audits the API request log and folds a feed of rule changes as a stream.

Every operator is a function from DataFrames to a lazy DataFrame; nothing is collected
to the driver.
"""

from grantflow.settings import Settings
from grantflow.sources.tables import Snapshot, load_snapshot

__all__ = ["Settings", "Snapshot", "load_snapshot"]

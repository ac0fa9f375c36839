"""DataFrame transformations that build the node, lookup and edge tables.

The ``compat`` flag, where accepted, produces the legacy output: the same schema, but with the
quirks that consumers of earlier builds of these tables may rely on.
"""

# NCBI taxonomy ID of Homo sapiens.
HUMAN_TAX_ID = 9606

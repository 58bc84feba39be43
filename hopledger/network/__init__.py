"""Graph analysis of the whole channel network, implemented as joins and aggregations over nodes and arcs."""

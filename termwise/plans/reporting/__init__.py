"""Business reports, dashboard JSON documents and ad-hoc SQL over the warehouse."""

"""DataFrame-in, DataFrame-out operators over readings, registry and KPIs."""

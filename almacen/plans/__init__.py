"""The retail star schema: curated tables, dimensions, fact and reports."""

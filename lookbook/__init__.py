"""lookbook: wardrobe gap and market-price analytics on Spark.

The library answers one question at scale: for each account, which
collectible looks (skins) and minis it neither owns nor has on order, and
what the cheapest current market offer is for each. Around that core sit
the loaders that turn raw landed API responses into typed tables, market
feed statistics, data-quality checks and report rendering.

Every function takes and returns Spark DataFrames (or writes them), so
the whole flow is one lazy logical plan that Catalyst optimises.
"""

__all__ = ["schemas"]

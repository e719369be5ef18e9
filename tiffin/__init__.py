"""Tiffin: a warehouse of restaurant orders on Spark, from CSV extracts and a record stream to reports and models."""

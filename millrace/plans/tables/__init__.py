"""Jobs for user-supplied tables: classification, scoring with a model file, and pivoting."""

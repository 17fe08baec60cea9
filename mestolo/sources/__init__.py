"""Reading and writing the tables, topics, catalogue files and the index."""

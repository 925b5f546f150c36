"""End-to-end jobs and the catalogue of named reports over a folder of tables."""

"""Composite jobs: ingest, validation gate, transform, load, and one ELT run
over a zone root that chains them."""

"""Readers: table folders, topics (Kafka or topic files) and landed export pages."""

"""The vaccination study's protocol and the pipelines that build its tables and models."""

"""Structured Streaming jobs for continuously arriving inputs."""

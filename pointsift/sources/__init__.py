"""Loaders that turn raw tables and files into clean inputs."""

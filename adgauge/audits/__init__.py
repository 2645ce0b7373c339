"""Data quality audits that find invalid, late, duplicate or missing recommendation inputs."""

"""Data quality audits that detect data loss during extraction and distortions introduced by the layers."""

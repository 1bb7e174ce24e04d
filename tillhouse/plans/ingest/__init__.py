"""CDC ingestion: raw landing, snapshots, mirroring, routing and audits."""

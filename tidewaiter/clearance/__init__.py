"""Customs clearance: split manifests by importer and generate each consignment's documents."""

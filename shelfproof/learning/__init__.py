"""Models trained on the catalog to detect errors that keyword rules miss and to rank findings."""

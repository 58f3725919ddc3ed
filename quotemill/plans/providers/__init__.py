"""Parse raw provider responses into typed quotes, with failover between stock providers."""

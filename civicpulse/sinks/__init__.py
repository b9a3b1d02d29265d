"""Writers: result documents, JSON-lines exports and keyed, versioned stores."""

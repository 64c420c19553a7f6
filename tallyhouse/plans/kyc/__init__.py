"""Know your customer (KYC) checks for newly onboarded customers."""

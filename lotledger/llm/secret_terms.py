"""Keyword lists used by the secret scanner."""

# Names commonly used to store or send credentials.
SECRET_WORDS = "auth authorization basic bearer credential key pass passphrase passwd password pwd secret token".split()

# Names of values that look random but are public.
PUBLIC_WORDS = (
    "build checksum commit digest etag fingerprint guid hash id integrity isbn md order request revision serial sha "
    "trace uuid version"
).split()

# Words that indicate a sample or placeholder value.
SAMPLE_WORDS = "demo dummy example fake mock placeholder replace sample test".split()

# Path keywords that indicate sample values or generated digests, and those that indicate live configuration.
SAMPLE_PATH_WORDS = (
    "doc example fixture lock mock readme sample spec test vendor".split()
)
CONFIG_PATH_WORDS = "conf config credential deploy env ini prod properties secret setting tfvars yaml yml".split()

# Key prefixes of well-known services, taken from their public documentation.
KEY_PREFIXES = (
    "-----BEGIN AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp-"
).split()

# Words that are common in identifiers, paths and placeholders but rare in random strings.
DICTIONARY = """
    access account action address admin api application article base body buffer build cache change check class
    client code com common config connection content context control count create current data date default
    delete demo description display document dummy element empty enable engine enter entry env error event
    example factory fake false field file filter find folder format from function get group handle header hello
    here hidden home host http image index info input insert instance interface item java key language layout
    length level lib line link list load local log main manager map message method mode module name network new
    node none null number object option order output package page param pass path place pool port post private
    process product project property provider public query read record redacted replace report request required
    resource response result root sample script search secret select server service session set size source
    start state static status store stream string style system table target test text the this time title todo
    token true type update url user util value variable version view window with word work write your
""".split()

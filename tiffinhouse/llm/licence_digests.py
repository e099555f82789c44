"""Digests of the licences that are too long to bundle as text."""

# Maps SPDX identifiers to the SHA-256 of the canonicalized published text. A second digest, where present, covers the
# text up to "END OF TERMS AND CONDITIONS", as it is often shipped without the appendix on how to apply the licence.
LONG_LICENCE_DIGESTS = {
    "Apache-2.0": (
        "0eeafe32e963eaa8b03c8ae86eb2956ce7267247ef1bdef6a363cb6c7733e330",
        "b1f8ce8408be9fb14562014c2223b3a145bd1c42ae14d8c84fbb6d377970469c",
    ),
    "Artistic-1.0-Perl": (
        "8de8419b05b376e0dc226723ef44410d3d669dba6405ad285d956d446763dc0a",
    ),
    "CC0-1.0": ("e3390f37da3ba5d5ec0adcac75a84f044322a4ac0ce3f1ececa9dd8710d532dd",),
    "GFDL-1.2-only": (
        "44ac40616a10482f0ee0189b60a1ad84a3148be186625f5ef00089fe14a54454",
    ),
    "GFDL-1.3-only": (
        "ac1ba150fe64a1254979595c646fee956246d2566ba41c69c302acf599b9b8f3",
    ),
    "GPL-1.0-only": (
        "07d917073bb199801aeee73436a46f7be1733e47efcfefcf2bdbe2e809c3f535",
        "30e3463d200a5ae296c52579ec4dea0762e605f1d8370ba66d19d46ac8499aab",
    ),
    "GPL-2.0-only": (
        "b141218a79975857e3e5897ece53fda540d7ca73ec236bb9aa56d72f83fe4cc3",
        "2f415d2e4267849c6cb2b280c454b87b11fd4ad40c32b321cd5d6aa0d86dafa4",
    ),
    "GPL-3.0-only": (
        "abcff37b5630d01572611cc758ce9e858a608a23808a787c903d47ca02086150",
        "213c69f75ca060bb23cc16a9b512f0f51ee4b0b4cd7acdd487c4b6a67d314849",
    ),
    "LGPL-2.0-only": (
        "5411f32a03d7185c0c5d90afcce6adfbfc03f00a0bb02c58ad5e8d35bcb8f829",
        "b9b682a21261332081853fb9cb8027effb18d1c6b152ceb10912b51e70fc95c0",
    ),
    "LGPL-2.1-only": (
        "ae1fb4fae57ebf436277ce1f796a73f1288ce24427fc6490dc6bcb98688cc2b0",
        "aa82d963a5c543dfeead45cc98e2c80241e2bcdd3f62d763e128613d91320c2d",
    ),
    "LGPL-3.0-only": (
        "493d4d7451c8af8016905fd2a376bde4b95ec07de811315a08663857c191d1bd",
    ),
    "MPL-1.1": ("fafbabfcace3d4f4356ded877f340288a0925852e2b5409940a7c7176aa075b1",),
    "MPL-2.0": ("6249e5d43e1c1023f7d75d3ccef7713ec63837c9d43c966dece806804c1f4edc",),
}
